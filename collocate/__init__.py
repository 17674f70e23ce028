"""Collocation mining on Spark.

Finds word pairs that are statistically bound together in large n-gram
corpora: yearly unigram and bigram counts are summed per decade, pairs with a
stop word are removed, the rest are scored with Dunning's log-likelihood ratio
and the best pairs of each decade are reported.  Around that core sit the
ingestion, audit, saved-stage, text-file, streaming and approximate jobs a
data team needs to run it on real deliveries.

Every job is a plain function that builds a lazy DataFrame plan from built-in
Spark SQL expressions; nothing corpus-sized passes through the Python driver.
"""

__all__ = ["__version__"]
__version__ = "0.3.0"
