"""moodscope: lexicon sentiment scoring and text counts on Spark.

The package scores social posts against a word-happiness lexicon, gives each
post one location, geofences posts to preset regions and counts words and
matching lines in text, in batch and as Structured Streaming jobs.  Every
transform is a ``Column -> Column`` or ``DataFrame -> DataFrame`` function, so
the same code serves batch tables and streaming micro-batches.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (DataFrame transforms), ``sinks`` (result tables), ``streaming``
(streaming jobs) and ``plans`` (ready-made jobs over a folder of tables).
"""
