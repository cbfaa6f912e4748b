"""Writers for individual files, reports, and tables that stay readable if a job is interrupted."""
