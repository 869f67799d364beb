"""quill: Spark jobs for operational records and short-post author profiling.

Two families of work live here:

* record ETL and keyed analytics over web logs, account exports, device
  status lines and activation XML;
* author profiling of short posts: self-description labelling, word-vector
  and engagement features, neural classifiers, and nearest-post search.

Every operator is a DataFrame transformation (or an MLlib stage), so Catalyst
plans, prunes and pushes down the work; Python only runs where a per-file
helper is unavoidable (XML well-formedness) or a vectorised kernel beats a
join (exact neighbour search).
"""

__version__ = "0.1.0"
