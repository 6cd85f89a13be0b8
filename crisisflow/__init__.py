"""crisisflow: find incident reports in tables and live streams of short posts.

The package is organised by the shape of its API:

* ``functions``  Column -> Column rules (cleaners, tokenizers, hashing, stems)
* ``sources``    readers and writers for the raw inputs (posts, status
                 payloads, wire records, keyword lists, word vectors)
* ``operators``  DataFrame -> DataFrame building blocks (matching, ranking,
                 quantiles, features, evaluation, models)
* ``plans``      complete jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming jobs over the same rules
"""

__version__ = "0.1.0"
