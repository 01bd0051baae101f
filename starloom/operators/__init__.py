"""Generic, column-parameterised warehouse operators (DataFrame in, DataFrame out)."""
