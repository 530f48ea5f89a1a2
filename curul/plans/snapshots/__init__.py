"""Create backups and sync copies of selected tables with a shared snapshot."""
