"""Whole jobs. Each query function takes ``(spark, root)``, where ``root`` is the
folder holding the input tables (``<root>/<table>.parquet``), and returns a
DataFrame; jobs that must write take their output folder as an argument, or take
a fresh folder under the session's checkpoint directory."""
