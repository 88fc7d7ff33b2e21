"""Column expressions: masks and type-family classification."""

from veilkit.functions.masks import (
    FAMILIES,
    family_of_field,
    family_of_type_name,
    mask_bigint,
    mask_boolean,
    mask_char,
    mask_date,
    mask_decimal,
    mask_double,
    mask_for_family,
    mask_int,
    mask_real,
    mask_smallint,
    mask_super,
    mask_time,
    mask_timestamp,
    mask_timestamptz,
    mask_timetz,
    mask_varchar,
    type_family,
    unmask,
)

__all__ = [
    "FAMILIES", "family_of_field", "family_of_type_name", "mask_bigint", "mask_boolean",
    "mask_char", "mask_date", "mask_decimal", "mask_double", "mask_for_family", "mask_int",
    "mask_real", "mask_smallint", "mask_super", "mask_time", "mask_timestamp",
    "mask_timestamptz", "mask_timetz", "mask_varchar", "type_family", "unmask",
]
