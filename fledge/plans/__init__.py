"""The library's jobs: lazy DataFrame plans from raw tables to results."""
