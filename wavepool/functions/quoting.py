"""Names and texts as SQL. One parsed expression is built far sooner than thousands of columns one by one."""

import re


def quoted_name(name: str) -> str:
    """A column's name, which may hold dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """A literal that means this text under any setting for escapes and variables."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w.-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )
