"""Writers: results tables, partitioned folders, windowed text archives, trace logs."""
