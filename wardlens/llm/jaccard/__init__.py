"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

:mod:`.screening` filters out documents that cannot have a match, :mod:`.sets` counts the shingles
of the remaining ones, :mod:`.signatures` indexes their prefixes by token combinations,
:mod:`.links` verifies the candidate pairs, and :mod:`.join` runs the full pipeline.
"""
