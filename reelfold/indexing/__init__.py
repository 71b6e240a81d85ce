"""The stored search index and the restartable steps that load and incrementally sync it."""
