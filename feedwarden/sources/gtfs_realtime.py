"""Decode GTFS Realtime responses into nested structs, with unset fields as null.

The output has the same structure as `from_protobuf` without requiring its connector JAR on the cluster. Defaults,
filtering and flattening are handled downstream with Spark expressions.
"""

import sys
from collections.abc import Sequence
from functools import partial
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.sources.polls import decode_payloads

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field numbers and types from the GTFS Realtime specification; `[]` marks a repeated field. Enums are declared as
# int32 to preserve values added in later versions.
MESSAGE_SCHEMAS = {
    "FeedMessage": {"header": (1, "FeedHeader"), "entity": (2, "FeedEntity[]")},
    "FeedHeader": {"gtfs_realtime_version": (1, "string"), "timestamp": (3, "uint64")},
    "FeedEntity": {
        "id": (1, "string"),
        "trip_update": (3, "TripUpdate"),
        "vehicle": (4, "VehiclePosition"),
        "alert": (5, "Alert"),
    },
    "TripUpdate": {
        "trip": (1, "TripDescriptor"),
        "stop_time_update": (2, "StopTimeUpdate[]"),
        "vehicle": (3, "VehicleDescriptor"),
    },
    "TripDescriptor": {
        "trip_id": (1, "string"),
        "start_time": (2, "string"),
        "start_date": (3, "string"),
        "schedule_relationship": (4, "int32"),
        "route_id": (5, "string"),
    },
    "VehicleDescriptor": {"id": (1, "string"), "label": (2, "string")},
    "StopTimeUpdate": {
        "stop_sequence": (1, "uint32"),
        "arrival": (2, "StopTimeEvent"),
        "departure": (3, "StopTimeEvent"),
        "stop_id": (4, "string"),
    },
    "StopTimeEvent": {"delay": (1, "int32"), "time": (2, "int64")},
    "VehiclePosition": {
        "trip": (1, "TripDescriptor"),
        "position": (2, "Position"),
        "current_stop_sequence": (3, "uint32"),
        "current_status": (4, "int32"),
        "timestamp": (5, "uint64"),
        "congestion_level": (6, "int32"),
        "stop_id": (7, "string"),
        "vehicle": (8, "VehicleDescriptor"),
        "occupancy_status": (9, "int32"),
    },
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "bearing": (3, "float"),
        "speed": (5, "float"),
    },
    "Alert": {
        "active_period": (1, "TimeRange[]"),
        "informed_entity": (5, "EntitySelector[]"),
        "cause": (6, "int32"),
        "effect": (7, "int32"),
        "url": (8, "TranslatedString"),
        "header_text": (10, "TranslatedString"),
        "description_text": (11, "TranslatedString"),
    },
    "TimeRange": {"start": (1, "uint64"), "end": (2, "uint64")},
    "EntitySelector": {
        "route_id": (2, "string"),
        "trip": (4, "TripDescriptor"),
        "stop_id": (5, "string"),
    },
    "TranslatedString": {"translation": (1, "Translation[]")},
    "Translation": {"text": (1, "string"), "language": (2, "string")},
}

# Spark has no unsigned types. Values that overflow the signed type use this sentinel, since null means unset.
_OVERFLOW_SENTINEL = -1
_SCALAR_TYPES = {
    "string": pa.string(),
    "float": pa.float32(),
    "int32": pa.int32(),
    "uint32": pa.int32(),
    "int64": pa.int64(),
    "uint64": pa.int64(),
}


def decode_gtfs_realtime(
    polls: DataFrame, entity_kinds: Sequence[str] = ()
) -> DataFrame:
    """Replace `payload` with the decoded `message`, or with an error if it cannot be decoded.

    The whole payload is validated, but each entity keeps only its ID and the fields listed in `entity_kinds`
    (`trip_update`, `vehicle`, `alert`), because Spark cannot prune columns inside a Python UDF.
    """
    entity_type = pa.struct(
        [
            field
            for field in _arrow_type("FeedEntity")
            if field.name in ("id", *entity_kinds)
        ]
    )
    message_type = pa.struct(
        {"header": _arrow_type("FeedHeader"), "entity": pa.list_(entity_type)}
    )
    return decode_payloads(
        polls,
        partial(_FeedMessageCodec, message_type),
        pa.field("message", message_type),
    )


def decode_unsigned(value: Column, default: int | None = None) -> Column:
    """Return the value of a decoded unsigned field, `default` if it is unset, or null if it overflowed."""
    return F.when(value.isNull(), default).when(value != _OVERFLOW_SENTINEL, value)


class _FeedMessageCodec:
    def __init__(self, message_type: pa.StructType) -> None:
        try:
            from google.protobuf import descriptor_pb2, message, message_factory
        except ImportError as error:
            raise ImportError(
                "Decoding GTFS Realtime needs the protobuf package on the executors."
            ) from error

        proto = descriptor_pb2.FileDescriptorProto(
            name="gtfs_realtime.proto", syntax="proto2"
        )
        for name, fields in MESSAGE_SCHEMAS.items():
            proto.message_type.add(
                name=name,
                field=[
                    _field_descriptor(field, *spec) for field, spec in fields.items()
                ],
            )
        self._message_class = message_factory.GetMessages([proto])["FeedMessage"]
        self._message_type = message_type
        self.errors = (message.DecodeError,)

    def parse(self, payload: bytes) -> object:
        return self._message_class.FromString(payload)

    def to_arrow(self, messages: list) -> pa.Array:
        valid_mask = [message is not None for message in messages]
        return _expand_with_nulls(
            _to_arrow(list(compress(messages, valid_mask)), self._message_type),
            valid_mask,
        )


def _field_descriptor(name: str, number: int, proto_type: str) -> dict[str, object]:
    element_type = proto_type.removesuffix("[]")
    label = "LABEL_OPTIONAL" if element_type == proto_type else "LABEL_REPEATED"
    type_spec = (
        {"type_name": element_type}
        if element_type in MESSAGE_SCHEMAS
        else {"type": f"TYPE_{element_type.upper()}"}
    )
    return {"name": name, "number": number, "label": label, **type_spec}


def _arrow_type(proto_type: str) -> pa.DataType:
    if proto_type.endswith("[]"):
        return pa.list_(_arrow_type(proto_type.removesuffix("[]")))
    if proto_type in MESSAGE_SCHEMAS:
        return pa.struct(
            {
                name: _arrow_type(field_type)
                for name, (_, field_type) in MESSAGE_SCHEMAS[proto_type].items()
            }
        )
    return _SCALAR_TYPES[proto_type]


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Convert values to Arrow column by column, which is several times faster than message by message."""
    if pa.types.is_list(arrow_type):
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, _to_arrow(list(chain.from_iterable(values)), arrow_type.value_type)
        )
    if pa.types.is_struct(arrow_type):
        children = [
            _field_to_arrow(values, field.name, field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    try:
        return pa.array(values, arrow_type)
    except (pa.ArrowInvalid, OverflowError):
        return pa.array(
            [_coerce_scalar(value, arrow_type) for value in values], arrow_type
        )


def _field_to_arrow(messages: list, name: str, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        valid_mask = [message.HasField(name) for message in messages]
        return _expand_with_nulls(
            _to_arrow(
                list(map(attrgetter(name), compress(messages, valid_mask))), arrow_type
            ),
            valid_mask,
        )
    values = list(map(attrgetter(name), messages))
    if not pa.types.is_list(arrow_type):
        # Unset fields default to zero or an empty string, so only falsy values need a `HasField` check.
        values = [
            value if value or message.HasField(name) else None
            for value, message in zip(values, messages)
        ]
    return _to_arrow(values, arrow_type)


def _expand_with_nulls(values: pa.Array, valid_mask: list[bool]) -> pa.Array:
    """Place `values` at the positions where `valid_mask` is true and fill the rest with nulls."""
    return values.take(
        pa.array(
            np.cumsum(valid_mask, dtype=np.int64) - 1, mask=np.logical_not(valid_mask)
        )
    )


def _coerce_scalar(
    value: str | bytes | int | None, arrow_type: pa.DataType
) -> str | int | None:
    if isinstance(value, int):
        return value if value < 1 << (arrow_type.bit_width - 1) else _OVERFLOW_SENTINEL
    return value.decode(errors="replace") if isinstance(value, bytes) else value
