"""The standard plans, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is an export directory (see ``lectern.sources.exports``). A plan passes its tables
to the library and reads any secret, dates or keys it needs from a third argument,
``settings``. Plans that write tables or models put them in a new directory under
``spark.checkpoint.dir``.
"""
