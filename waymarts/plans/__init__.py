"""The tables and reports that the library builds, one package per subject area.

In each package, regular modules define DataFrame transformations, and ``queries`` runs them over a
folder of tables (see :class:`waymarts.plans.tables.Tables`). The ``.sql`` files are
unoptimized reference implementations in DuckDB SQL; the tests compare the results of the two.
"""
