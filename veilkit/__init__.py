"""veilkit: column masking and access-policy analytics on Spark.

The library turns governance inputs (compiled project manifests, access and
masking policy documents, warehouse catalog exports, published grant
snapshots, build results and access logs) into DataFrames that answer four
questions at catalog scale:

* who may do what on each governed table (``operators.access``),
* what a masked value looks like (``functions.masks``),
* who sees clear values (``operators.protect``, ``operators.masking``),
* what has to change to reach the desired state (``plans``).

Every operator is a plain function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
