"""Ready-made plans: each runs one job or report over an archive and returns its result.

A plan is a function of a session and the archive's folder. Those of streaming and maintenance
jobs run the real job to its end in a ``Workspace``, and read back what it wrote.
"""
