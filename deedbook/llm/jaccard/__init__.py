"""An exact Jaccard self-join of documents on their word shingles; see `join` for the steps."""
