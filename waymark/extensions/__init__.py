"""Extension hooks for adding URLs to a build, setting page sizes and rewriting links."""
