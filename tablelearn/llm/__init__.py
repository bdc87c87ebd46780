"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator and the job that applies it to a folder of
Parquet tables: language identification (``language``), exact and near
duplicates (``exact_copies``, ``near_copies``), source mixing (``mixing``),
sharding (``sharding``), sampled tokenization (``pieces``), main text of web
pages (``page_text``), exact vector search (``vector_search``), dated URL
lists (``url_lists``), token-file counts (``token_files``), Merkle manifests
(``manifest``), packed token sequences (``packing``) and fill-in-the-middle texts
(``fill_middle``).
"""
