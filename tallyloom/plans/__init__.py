"""The batch workloads, one package for each subject.

Each package has the same outline: ``tables`` declares its inputs, ``queries`` holds the entry points,
which take a session and the location of those inputs, and ``expected_sql`` states their results in
plain DuckDB SQL for the tests. The modules in between work on DataFrames.
"""
