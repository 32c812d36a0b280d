"""Tournament game models: training, evaluation, pruning, feature attribution and inference.

The jobs build the modelling table from an archive. If ``saved_table`` is set to the path of an
``all_features`` table, they read that instead.
"""
