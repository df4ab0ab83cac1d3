"""Jobs over a warehouse folder and the batch, incremental and partitioned runs."""
