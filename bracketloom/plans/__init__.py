"""End-to-end pipelines that build feature files and matchup tables from the source tables.

Each job writes to ``output_dir``, overwriting its own previous output. If ``output_dir`` is omitted,
the job uses a new directory under the cluster's shared directory.
"""
