"""Table operators: ``DataFrame -> DataFrame`` transforms composed with ``df.transform``."""
