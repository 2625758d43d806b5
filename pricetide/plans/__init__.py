"""Domain logic as DataFrame transformations. Only the ``stored_*`` modules persist their own tables."""
