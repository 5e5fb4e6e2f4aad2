"""Delivery-fleet planning analytics on Spark.

The package turns order, zone-hour, contract, roster and shift tables into
point-in-time features, utilisation and delivery-time models, hourly
throughput targets, rider demand and a rider-to-zone allocation.  Every job
is a composition of DataFrame transformations; nothing is collected to the
driver.

Layout:

* ``sources``   - declared schemas, table readers and writers.
* ``functions`` - Column expressions (calendar, spans, shift labels, ratios).
* ``operators`` - reusable DataFrame operators (trailing windows, grouped
  statistics, exact distributed top-k, checks).
* ``plans``     - the end-to-end jobs, one public function per job, each
  taking ``(spark, data_dir)``.
* ``streaming`` - kept empty on purpose: every input is a finished table.
"""

__version__ = "0.1.0"
