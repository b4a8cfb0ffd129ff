"""starmart: build, load and audit star-schema warehouses with Spark DataFrames.

The worked model is a warehouse of traveller arrivals (:mod:`starmart.plans.arrivals`):
nine raw sources are read, cleaned into one fact and six dimensions, conformed
on six foreign keys, written as Parquet with the fact partitioned by arrival
date, read back and audited. Everything runs as Spark DataFrame plans; nothing
is collected to the driver except small reports and scalar checks.
"""

__version__ = "0.1.0"
