"""Top-k search: find the candidates with the highest dot product or cosine similarity for each seed (query) vector.

Spark groups vectors into tiles of bounded size. A task scores a tile by matrix multiplication and emits only the top
``k`` matches per seed. The modules differ in how they select the seed-candidate pairs to score:

* ``dense``: model factors. Norms and angles give an upper bound on the scores of a group of candidates.
* ``terms``: short sparse vectors, such as TF-IDF. Seeds look up their rare terms and skip the frequent ones.
* ``sparse``: rating vectors of any size. Only the dimensions that blocks have in common are shuffled.
* ``paired``: all pairs of many blocks. Each block is stored once and read by the tasks that score its pairs.
* ``approximate``: stops early, once an exact search on a sample of the seeds shows that recall is high enough.

Every search returns ``seed_id, pos, match_id, score``, ranked by score rounded to six decimals, then by smallest id.
"""
