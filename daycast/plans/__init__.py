"""Runnable jobs: each function takes a session and a folder of input tables.

``preparation``, ``training`` and ``registry`` hold one job per report or
stage; ``nightly`` chains the three nightly stages; ``incremental`` refreshes
the tables file by file.
"""
