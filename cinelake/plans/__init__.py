"""Jobs: each composes operators over the raw tables of a landing folder.

Every job takes ``(spark, folder)`` and returns a DataFrame.  Jobs that must
write tables (silver, gold, models, recommendations) write them to the lake
of that folder (:class:`cinelake.sources.lake.Lake`) and return the written
table read back.
"""
