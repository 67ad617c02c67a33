"""End-to-end pipelines with checkpointed stages that can resume after a restart."""
