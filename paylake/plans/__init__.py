"""Multi-step jobs: the stored search index, publication, the medallion and daily batch runs."""
