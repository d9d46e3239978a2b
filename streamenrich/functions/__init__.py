"""Column expressions used by the operators. All of them run inside the JVM."""

from streamenrich.functions.payloads import (
    message_key,
    response_body,
    transformed_text,
    service_url,
    error_text,
    first_header,
)

__all__ = [
    "message_key",
    "response_body",
    "transformed_text",
    "service_url",
    "error_text",
    "first_header",
]
