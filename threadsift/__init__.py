"""threadsift: forum comments to labelled n-gram features, as Spark jobs.

Subpackages:

* ``functions``: Column expressions for the comment cleaner and n-grams;
* ``operators``: DataFrame-to-DataFrame jobs (cleaning, joins, deduplication,
  thread depth, vocabulary and count vectors, sketches);
* ``sources``: table catalog, file formats and the raw feed parser;
* ``plans``: end-to-end jobs over a folder of tables or delivered files;
* ``streaming``: Structured Streaming jobs over the comment feed.
"""
