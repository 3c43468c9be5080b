"""Last-touch attribution stages, each implemented as a DataFrame transformation."""
