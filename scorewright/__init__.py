"""scorewright: customer credit-risk scoring on Spark.

Turns a landed payment feed into per-customer recency, frequency and monetary
features, segments customers into risk groups, encodes categories by Weight of
Evidence, trains and evaluates classifiers, and scores customers (in batch or
from a stream of scoring requests) with a probability, a 300-850 credit score
and a risk band. Everything runs as DataFrame, MLlib and Structured Streaming
jobs; nothing is collected to the driver except fitted state of fixed size.

Package layout:

- ``sources``: declared schemas, table readers, CSV feed, frozen model state.
- ``functions``: column expressions (time parsing, score mapping, logs).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the feed and request jobs.
"""

__version__ = "0.1.0"
