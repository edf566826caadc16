"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| `pii` | Detect and redact personal data |
| `quality_rules` | Reject documents that are statistical outliers within their peer group |
| `quality_classifier` | Train a quality classifier on labelled documents |
| `substring_dedup` | Remove passages duplicated from an earlier document |
| `jaccard_join` | Group near duplicates |
| `decontamination` | Detect copies of benchmark items |
| `chat` | Collapse and render logged conversations |
| `conversation_repair` | Restore turn order in corrupted conversations |
| `url_filters` | Allow or block pages using host and path rules |
| `clustering` | Cluster embeddings around centroids |
| `mixing` | Upsample or downsample sources to match target weights |
| `sharding` | Split a corpus into equally sized shards |
| `warc` | Read and write web archives |

Document DataFrames have an integer `doc_id` column and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
