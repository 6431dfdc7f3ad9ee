"""Parse GTFS Realtime trip updates, vehicle positions and service alerts into typed records.

Trip and vehicle records use the protocol defaults for unset fields (empty string, zero), and null only when the
enclosing event or position is missing. Alert records use null for all unset fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.numbers import float_to_decimal
from feedwarden.schemas import VEHICLE_FIELDS
from feedwarden.sources.gtfs_realtime import decode_gtfs_realtime, decode_unsigned

# The protocol's default for a vehicle's current_status. All other enums default to 0.
IN_TRANSIT_TO = 2


def read_stop_predictions(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `records`, one per stop-time update."""
    return _read(
        polls,
        "trip_update",
        F.flatten(F.transform(_filter_entities("trip_update"), _stop_predictions)),
    )


def read_vehicle_positions(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `records`, one per vehicle position."""
    return _read(
        polls, "vehicle", F.transform(_filter_entities("vehicle"), vehicle_position)
    )


def read_service_alerts(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `records`, one per combination of alert, active period and affected entity."""
    return _read(
        polls,
        "alert",
        F.flatten(F.transform(_filter_entities("alert"), _alert_records)),
    )


def vehicle_position(entity: Column) -> Column:
    """Build a typed record from a vehicle position entity."""
    report = entity.vehicle
    position = entity.vehicle.position
    position_fields = {
        name: F.when(
            position.isNotNull(),
            float_to_decimal(_number_or_zero(position[name]), VEHICLE_FIELDS[name]),
        )
        for name in ("latitude", "longitude", "bearing", "speed")
    }
    return struct_of(
        {
            **_trip_fields(entity, report),
            "vehicle_label": _text_or_empty(report.vehicle.label),
            **position_fields,
            "timestamp_utc": decode_unsigned(report.timestamp, 0),
            "current_stop_sequence": decode_unsigned(report.current_stop_sequence, 0),
            "stop_id": _text_or_empty(report.stop_id),
            "current_status": _enum_or_default(report.current_status, IN_TRANSIT_TO),
            "congestion_level": _enum_or_default(report.congestion_level),
            "occupancy_status": _enum_or_default(report.occupancy_status),
        }
    )


def _read(polls: DataFrame, entity_type: str, records: Column) -> DataFrame:
    return (
        decode_gtfs_realtime(polls, [entity_type])
        .withColumn("records", records)
        .drop("message")
    )


def _filter_entities(entity_type: str) -> Column:
    return F.filter("message.entity", lambda entity: entity[entity_type].isNotNull())


def _trip_fields(entity: Column, report: Column) -> dict[str, Column]:
    return {
        "entity_id": _text_or_empty(entity.id),
        **{
            name: _text_or_empty(report.trip[name])
            for name in ("trip_id", "route_id", "start_time", "start_date")
        },
        "schedule_relationship": _enum_or_default(report.trip.schedule_relationship),
        "vehicle_id": _text_or_empty(report.vehicle.id),
    }


def _stop_predictions(entity: Column) -> Column:
    def build_prediction(stop: Column) -> Column:
        stop_fields = {
            "stop_sequence": decode_unsigned(stop.stop_sequence, 0),
            "stop_id": _text_or_empty(stop.stop_id),
        }
        event_fields = {
            **_event_fields(stop, "arrival"),
            **_event_fields(stop, "departure"),
        }
        return struct_of(
            {**_trip_fields(entity, entity.trip_update), **stop_fields, **event_fields}
        )

    return F.transform(entity.trip_update.stop_time_update, build_prediction)


def _event_fields(stop: Column, event_name: str) -> dict[str, Column]:
    event = stop[event_name]
    return {
        f"{event_name}_delay_seconds": F.when(
            event.isNotNull(), _number_or_zero(event.delay)
        ),
        f"{event_name}_time_utc": F.when(
            event.isNotNull(), _number_or_zero(event.time)
        ),
    }


def _alert_records(entity: Column, index: Column) -> Column:
    alert = entity.alert

    def build_record(period_no: Column, target_no: Column) -> Column:
        period = F.get(alert.active_period, period_no - 1)
        target = F.get(alert.informed_entity, target_no - 1)
        return struct_of(
            {
                "alert_no": index + 1,
                "period_no": period_no,
                "target_no": target_no,
                "entity_id": entity.id,
                "cause": alert.cause.cast("string"),
                "effect": alert.effect.cast("string"),
                "active_start_utc": decode_unsigned(period.start),
                "active_end_utc": decode_unsigned(period.end),
                "route_id": target.route_id,
                "stop_id": target.stop_id,
                "trip_id": target.trip.trip_id,
                **{
                    name: F.get(alert[name].translation, 0).text
                    for name in ("header_text", "description_text", "url")
                },
            }
        )

    def build_period_records(period_no: Column) -> Column:
        return F.transform(
            _item_numbers_or_zero(alert.informed_entity),
            lambda target_no: build_record(period_no, target_no),
        )

    return F.flatten(
        F.transform(_item_numbers_or_zero(alert.active_period), build_period_records)
    )


def _item_numbers_or_zero(items: Column) -> Column:
    """Return [1, ..., n] for n items, or [0] for an empty array so that the alert still produces a record."""
    return F.sequence(F.least(F.array_size(items), F.lit(1)), F.array_size(items))


def _text_or_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def _number_or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _enum_or_default(value: Column, default: int = 0) -> Column:
    return F.coalesce(value, F.lit(default)).cast("string")
