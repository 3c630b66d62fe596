"""quarry: ranked keyword search over document collections, written as Spark DataFrame jobs.

The package reads wiki page dumps (JSON or XML) or any table of text, analyzes the text into
token lists, keeps a stored forward index and an inverted index, computes term and corpus
statistics, and ranks documents against keyword queries with a BM25-style score.

Sub-packages:

* ``functions``  column expressions: text analysis and the scoring formulas
* ``operators``  DataFrame -> DataFrame steps: analysis, statistics, ranking, vocabulary,
                 revision feeds, batch search and evaluation
* ``sources``    readers and writers: dump files, stored index tables, result files
* ``plans``      whole jobs that chain the steps: build an index, search it, update it
* ``streaming``  the same jobs fed by Structured Streaming sources, restart-safe
"""
