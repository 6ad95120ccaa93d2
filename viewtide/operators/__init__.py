"""DataFrame -> DataFrame transforms.  Each works on a batch DataFrame and,
unless noted, on a streaming one too."""
