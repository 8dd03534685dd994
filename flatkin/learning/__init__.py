"""Models for related tables: layout discovery and imputation of codes and foreign keys.

Supervised jobs take a ``split`` column: they fit on ``train`` rows only, are evaluated on ``test``
rows, and also generate predictions for ``unlabelled`` rows.
"""
