"""Parse arbitrary PDFs, including scans, with the optional layout and OCR library ``docling``."""

from functools import cached_property
from io import BytesIO


class LayoutModelParser:
    """A docling parser for the extraction operators. Models are loaded once per task."""

    def __call__(self, content: bytes) -> list[tuple[str, str]]:
        converter, stream_cls = self._library
        result = converter.convert(
            stream_cls(name="document.pdf", stream=BytesIO(content))
        )
        return [(item.label.value, item.text) for item in result.document.texts]

    @cached_property
    def _library(self) -> tuple:
        try:
            from docling.datamodel.base_models import DocumentStream, InputFormat
            from docling.document_converter import DocumentConverter

            converter = DocumentConverter()
            converter.initialize_pipeline(InputFormat.PDF)
        except Exception as error:
            # Callers would treat any other exception type as an unreadable document.
            raise ImportError("the executors need docling and its models") from error
        return converter, DocumentStream
