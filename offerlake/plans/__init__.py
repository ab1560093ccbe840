"""End-to-end jobs: each reads the feed tables under a base folder and
returns (or writes) one result table."""
