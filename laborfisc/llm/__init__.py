"""Operators that prepare a text corpus for language model training.

| Module       | Task                                    | Method                               |
|--------------|-----------------------------------------|--------------------------------------|
| `language`   | detect each document's language         | rank-order n-gram profiles           |
| `jaccard`    | match and remove near duplicates        | token-combination prefixes           |
| `repetition` | drop repetitive and noisy documents     | duplicate n-gram coverage            |
| `resampling` | sample documents similar to a target    | importance weights and Gumbel top-k  |
| `licenses`   | detect license notices                  | exact containment join               |
| `pii`        | detect and redact personal data         | weak supervision                     |
| `mixing`     | upsample sources to target weights      | capped water-filling                 |
| `packing`    | pack documents into training sequences  | bin completion                       |
| `neighbours` | find nearest neighbours of embeddings   | hash-prefix forest                   |
| `warc`       | write and read web archives             | chunked record table                 |

`jobs` applies each operator to the tables in a source directory. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
