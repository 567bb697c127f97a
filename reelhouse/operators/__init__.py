"""DataFrame -> DataFrame building blocks of the loader and its reports."""
