"""End-to-end jobs: each reads the input tables of a folder and returns its
result as a DataFrame (after performing any writes the job is about)."""
