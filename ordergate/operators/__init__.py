"""Relational building blocks: lookups, rules, guards, table changes, replays, rebase."""
