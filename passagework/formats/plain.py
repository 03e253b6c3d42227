"""Parse plain text files."""


def read_items(content: bytes) -> list[tuple[str, str]]:
    """Return one ``text`` item per non-empty line. Raise if the content is not valid UTF-8."""
    return [("text", line) for line in content.decode("utf-8").split("\n") if line]
