"""DataFrame operators of the donor pipeline, each a plain function of DataFrames."""
