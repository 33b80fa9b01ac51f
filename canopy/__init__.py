"""canopy: Spark jobs for a city's street-tree inventory.

The package ingests tree records from a paged JSON API and a message topic,
lands them as a flat table, computes district and species reports, appends
them to history tables and answers time-series and audit questions over
those histories, all as DataFrame plans.

Layout:
    functions/  column expressions (JSON decode, name folding, geometry)
    operators/  DataFrame -> DataFrame building blocks
    sources/    readers and writers (tables, topic, CSV, JDBC, histories)
    plans/      the reports, audits and analyses, one function per question
    streaming/  Structured Streaming versions of the landing and counts
    runners     one (spark, tables_folder) entry per query, for batch runs
    __main__    ``python -m canopy <query> <tables_folder>`` runs one of them
"""

__version__ = "0.1.0"
