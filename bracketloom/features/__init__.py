"""Team-season features.

Each module defines DataFrame transformations, followed by the jobs that apply
them to an archive directory.
"""
