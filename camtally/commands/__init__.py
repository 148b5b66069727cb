"""CLI commands, grouped by topic.

Each command is a function whose parameters become options and whose docstring becomes help text.
`data` is the directory of input tables, and `folder` is where the job persists its own tables
between runs.
"""
