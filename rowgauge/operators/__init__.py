"""DataFrame-to-DataFrame operators. They work on any table, given a rule set or column names."""
