"""DataFrame-to-DataFrame operators, grouped by domain.

In each package, ``queries`` applies the operators to the tables in a data directory, and ``sql`` defines
the expected results of those queries.
"""
