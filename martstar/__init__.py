"""martstar: a Spark-native order-analytics warehouse.

Raw marketplace extracts (orders, customers, lines, payments, reviews,
products, sellers, zip points) are landed as typed bronze tables, cleaned
into silver under explicit table contracts, modelled as a star schema of six
dimensions and four facts, validated by an 80-check suite and queried by
business reports. Every step is a lazy DataFrame transformation; only the
refresh plans write, and they publish a layer only after its gate passes.

Subpackages:

* ``sources``   -- table schemas, raw readers, CSV landing, atomic publishing
* ``functions`` -- column expressions shared by every job (trimming, codes,
                   date keys, money and ratio rules)
* ``operators`` -- cleaning, contracts, surrogate keys, calendar, dimensions,
                   facts, profiling, analytics, reports and validation checks
* ``plans``     -- the silver/gold model and the refresh pipelines
* ``streaming`` -- continuous landing and streaming revenue
"""

__version__ = "0.1.0"
