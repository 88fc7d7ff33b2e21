"""Mask expressions for the fifteen column type families.

Each mask is a ``Column -> Column`` function built from native Spark
expressions, so masking stays inside whole-stage code generation and never
calls Python per row. Three families are pseudonymised by a hash (text by
MD5, 32-bit integers by MurmurHash3, 64-bit integers by FNV-1a); hashes keep
NULL as NULL and are unsalted, so equal inputs stay joinable. The other
twelve families are replaced by a constant, NULLs included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The masking families, in the order policies are registered.
FAMILIES: tuple[str, ...] = (
    "varchar", "char", "smallint", "int", "bigint", "decimal", "real",
    "double_precision", "date", "timestamp", "timestamptz", "time", "timetz",
    "boolean", "super",
)

# Warehouse type names (lower-cased, cut before '(' and trimmed) per family.
FAMILY_TYPE_NAMES: dict[str, tuple[str, ...]] = {
    "varchar": ("varchar", "character varying", "nvarchar", "text"),
    "char": ("char", "character", "nchar", "bpchar"),
    "smallint": ("smallint", "int2"),
    "int": ("integer", "int", "int4"),
    "bigint": ("bigint", "int8"),
    "decimal": ("decimal", "numeric"),
    "real": ("real", "float4"),
    "double_precision": ("double precision", "float8", "float"),
    "date": ("date",),
    "timestamp": ("timestamp", "timestamp without time zone"),
    "timestamptz": ("timestamptz", "timestamp with time zone"),
    "time": ("time", "time without time zone"),
    "timetz": ("timetz", "time with time zone"),
    "boolean": ("boolean", "bool"),
    "super": ("super",),
}

TYPE_NAME_TO_FAMILY: dict[str, str] = {
    name: family for family, names in FAMILY_TYPE_NAMES.items() for name in names
}

# Constant masks: the text placeholder, the numeric sentinel and the
# semi-structured placeholder object.
CHAR_MASK = "***"
NUMERIC_MASK = -999
SUPER_MASK = '{"*":"*"}'
TIME_MASK = "00:00:00"
TIMETZ_MASK = "00:00:00+00:00"

# Seed that makes Spark's seeded murmur3 chain start from seed 0:
# hash(-1693959553) under Spark's default seed 42 is exactly 0.
_MURMUR_SEED_ZERO = -1693959553

# FNV-1a 64-bit offset basis split into 32-bit halves; the prime is
# 2**40 + 435 (0x100000001b3).
_FNV_OFFSET_HI = 0xCBF29CE4
_FNV_OFFSET_LO = 0x84222325
_FNV_PRIME_LOW = 435
_LOW32 = 0xFFFFFFFF


def family_of_type_name(type_name: Column) -> Column:
    """Family of a raw warehouse type name, or NULL when unsupported."""
    lookup = F.create_map(*[F.lit(x) for pair in TYPE_NAME_TO_FAMILY.items() for x in pair])
    key = F.trim(F.substring_index(F.lower(type_name), "(", 1))
    return F.element_at(lookup, key)


def type_family(type_name: str | None) -> str | None:
    """Python twin of :func:`family_of_type_name` for one name."""
    if type_name is None:
        return None
    return TYPE_NAME_TO_FAMILY.get(type_name.lower().split("(", 1)[0].strip())


def _declared_length(type_name: str) -> int | None:
    match = re.search(r"\(\s*(\d+)", type_name)
    return int(match.group(1)) if match else None


def family_of_field(field: T.StructField) -> tuple[str | None, int | None]:
    """Family of a DataFrame column by its Spark type, plus a char length.

    ``char(n)`` columns show as strings carrying the declared type in field
    metadata; that metadata decides between the char and varchar families.
    """
    dt = field.dataType
    declared = (field.metadata or {}).get("__CHAR_VARCHAR_TYPE_STRING")
    if isinstance(dt, T.CharType):
        return "char", dt.length
    if isinstance(dt, T.VarcharType):
        return "varchar", None
    if isinstance(dt, T.StringType):
        if declared and declared.lower().startswith("char"):
            return "char", _declared_length(declared)
        return "varchar", None
    simple = {
        T.ShortType: "smallint", T.IntegerType: "int", T.LongType: "bigint",
        T.DecimalType: "decimal", T.FloatType: "real", T.DoubleType: "double_precision",
        T.DateType: "date", T.TimestampNTZType: "timestamp", T.TimestampType: "timestamptz",
        T.BooleanType: "boolean",
    }
    for cls, family in simple.items():
        if isinstance(dt, cls):
            return family, None
    if isinstance(dt, getattr(T, "VariantType", ())):
        return "super", None
    if isinstance(dt, getattr(T, "TimeType", ())):
        return "time", None
    return None, None


def mask_varchar(c: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes; NULL stays NULL."""
    return F.md5(c)


def mask_char(c: Column, length: int | None = None) -> Column:
    """The placeholder ``***`` cut to the declared length, for every row."""
    return F.lit(CHAR_MASK if length is None else CHAR_MASK[:length])


def mask_smallint(c: Column) -> Column:
    return F.lit(NUMERIC_MASK).cast("smallint")


def mask_int(c: Column) -> Column:
    """MurmurHash3 x86 32-bit, seed 0, over the four little-endian bytes."""
    return F.when(c.isNotNull(), F.hash(F.lit(_MURMUR_SEED_ZERO), c.cast("int")))


def mask_bigint(c: Column) -> Column:
    """FNV-1a 64-bit over the eight little-endian bytes, as a signed bigint.

    Spark has no FNV function and ANSI mode rejects 64-bit overflow, so the
    hash state is kept as two 32-bit halves in 64-bit arithmetic. Per byte
    ``x = lo ^ byte``; multiplying by the prime gives
    ``hi' = (435*hi + (435*x >> 32) + (x << 8)) mod 2**32`` and
    ``lo' = 435*x mod 2**32``. Each round's ``x`` only depends on the
    previous one, which keeps the expression tree small.
    """
    v = c.cast("bigint")
    hi = F.lit(_FNV_OFFSET_HI).cast("bigint")
    x = None
    for k in range(8):
        byte = F.shiftright(v, 8 * k).bitwiseAND(F.lit(255))
        if x is None:
            x = F.lit(_FNV_OFFSET_LO).cast("bigint").bitwiseXOR(byte)
        else:
            x = (F.lit(_FNV_PRIME_LOW) * x).bitwiseAND(F.lit(_LOW32)).bitwiseXOR(byte)
        hi = (F.lit(_FNV_PRIME_LOW) * hi
              + F.shiftright(F.lit(_FNV_PRIME_LOW) * x, 32)
              + F.shiftleft(x, 8)).bitwiseAND(F.lit(_LOW32))
    lo = (F.lit(_FNV_PRIME_LOW) * x).bitwiseAND(F.lit(_LOW32))
    return F.shiftleft(hi, 32).bitwiseOR(lo)


def mask_decimal(c: Column, precision: int = 38, scale: int = 0) -> Column:
    """-999 at the column's precision; NULL when -999 does not fit."""
    return F.lit(NUMERIC_MASK).try_cast(T.DecimalType(precision, scale))


def mask_real(c: Column) -> Column:
    return F.lit(float(NUMERIC_MASK)).cast("float")


def mask_double(c: Column) -> Column:
    return F.lit(float(NUMERIC_MASK)).cast("double")


def mask_boolean(c: Column) -> Column:
    return F.lit(False)


def mask_date(c: Column) -> Column:
    return F.expr("DATE'0001-01-01'")


def mask_timestamp(c: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")


def mask_timestamptz(c: Column) -> Column:
    """Year-1 midnight pinned to UTC, whatever the session time zone."""
    return F.expr("TIMESTAMP'0001-01-01 00:00:00+00:00'")


def mask_time(c: Column, as_time_type: bool = False) -> Column:
    """Midnight; a ``TIME`` value when the column has the time type."""
    return F.expr("TIME'00:00:00'") if as_time_type else F.lit(TIME_MASK)


def mask_timetz(c: Column) -> Column:
    return F.lit(TIMETZ_MASK)


def mask_super(c: Column, as_variant: bool = False) -> Column:
    """The placeholder object; a variant when the column is a variant."""
    return F.parse_json(F.lit(SUPER_MASK)) if as_variant else F.lit(SUPER_MASK)


def unmask(c: Column) -> Column:
    """The clear value: every family's unmask policy is the identity."""
    return c


def mask_for_family(family: str, c: Column, data_type: T.DataType | None = None,
                    char_length: int | None = None) -> Column:
    """The mask of ``family`` applied to ``c``, cast back to ``data_type``."""
    if family == "decimal" and isinstance(data_type, T.DecimalType):
        return mask_decimal(c, data_type.precision, data_type.scale)
    is_variant = isinstance(data_type, getattr(T, "VariantType", ()))
    is_time = isinstance(data_type, getattr(T, "TimeType", ()))
    builders = {
        "varchar": lambda: mask_varchar(c),
        "char": lambda: mask_char(c, char_length),
        "smallint": lambda: mask_smallint(c),
        "int": lambda: mask_int(c),
        "bigint": lambda: mask_bigint(c),
        "decimal": lambda: mask_decimal(c),
        "real": lambda: mask_real(c),
        "double_precision": lambda: mask_double(c),
        "date": lambda: mask_date(c),
        "timestamp": lambda: mask_timestamp(c),
        "timestamptz": lambda: mask_timestamptz(c),
        "time": lambda: mask_time(c, as_time_type=is_time),
        "timetz": lambda: mask_timetz(c),
        "boolean": lambda: mask_boolean(c),
        "super": lambda: mask_super(c, as_variant=is_variant),
    }
    if family not in builders:
        raise ValueError(f"unknown masking family {family!r}")
    masked = builders[family]()
    if data_type is not None and not is_variant and not is_time:
        masked = masked.cast(data_type)
    return masked
