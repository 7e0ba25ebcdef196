"""DataFrame -> DataFrame operators over the typed trip table.

Each operator works the same on a table and on a stream unless its docstring
says otherwise.
"""
