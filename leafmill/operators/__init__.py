"""DataFrame -> DataFrame building blocks, grouped by subject.

- ``wordcount``: token explosion, the four count normalisations, per-file
  counts, line summaries, splitting whole files into lines.
- ``metadata``: header fields per book and their distributions, copy groups.
- ``countfiles``: validation and merging of earlier ``word<TAB>count`` outputs.
- ``tfidf``: term lists, term counts, the capped vocabulary, IDF and weights.
- ``similarity``: cosine against one or many targets, rankings, batches.
- ``allpairs``: exact all-pairs cosine by blocks of documents.
- ``lsh``: near-duplicate pairs by random-hyperplane hashing.
- ``network``: author-years, influence edges, degrees without edges.
- ``graph``: components and hop distances of the author network.
- ``ranking``: top-k, per-group top-k and distributed row numbers.
"""
