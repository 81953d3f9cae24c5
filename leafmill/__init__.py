"""leafmill: text-corpus analytics on Spark DataFrames.

Word counts under several normalisations, book-header metadata, TF-IDF
similarity between books and an author network, all expressed as Spark
DataFrame plans that scale from a laptop to a cluster.

Subpackages:

- ``functions``: Column expressions (tokenisers, cleaners, header fields).
- ``sources``: readers and writers (tables, text files, tab-separated counts).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs over a data folder, one function per job.
- ``streaming``: incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
