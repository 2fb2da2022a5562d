"""The jobs. Each ``run_<name>(spark, folder)`` reads the raw extracts in
``folder`` and returns the result as a DataFrame; the DataFrame-level
functions beside them hold the logic and can be reused on any input."""
