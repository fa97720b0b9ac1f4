"""newssignal: Spark jobs that relate news headline tone to market price moves.

The package is organised by the kind of work each module does:

- ``sources``    readers and writers for the archive, search responses, price bars
                 and the sentiment lexicon, each with a declared schema;
- ``functions``  column expressions (time parsing, bucketing, text matching, rounding);
- ``operators``  DataFrame -> DataFrame building blocks (validation, dedup, scoring,
                 outlet aggregates, price features, evaluation, graph components);
- ``plans``      end-to-end jobs composed from the operators, each with a
                 ``run_<name>(spark, tables_dir)`` entry point that reads the tables;
- ``streaming``  Structured Streaming ingestion and incremental aggregates.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
