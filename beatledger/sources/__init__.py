"""Read and clean exports from drop folders (workbooks and CSV files) and landed tables."""
