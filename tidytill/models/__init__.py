"""Statistical models for the decisions that fixed cleaning rules handle poorly."""
