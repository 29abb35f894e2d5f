"""Writers for messages, keyed partitions, changelogs and atomic sets."""
