"""Secret detection and redaction: regexes find candidates, and a random forest filters out false positives."""
