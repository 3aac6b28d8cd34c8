"""Writers: versioned snapshots, quarantine folders, log files, counter targets."""
