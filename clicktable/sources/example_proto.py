"""The ``Example`` record message, built at import time from its public schema.

The schema is the well-known TFRecord ``Example`` layout::

    Example  { Features features = 1; }
    Features { map<string, Feature> feature = 1; }
    Feature  { oneof kind { BytesList bytes_list = 1; FloatList float_list = 2;
                            Int64List int64_list = 3; } }
    BytesList { repeated bytes value = 1; }
    FloatList { repeated float value = 1 [packed]; }
    Int64List { repeated int64 value = 1 [packed]; }

It is declared here with the installed ``protobuf`` runtime, so parsing and
serialising run in its native implementation.
"""

from __future__ import annotations

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_PACKAGE = "clicktable.records"


def _build():
    f = descriptor_pb2.FileDescriptorProto()
    f.name = "clicktable_example.proto"
    f.package = _PACKAGE
    f.syntax = "proto3"
    FD = descriptor_pb2.FieldDescriptorProto

    def message(name, fields, nested=None, oneof=None):
        m = f.message_type.add() if nested is None else nested.nested_type.add()
        m.name = name
        if oneof:
            m.oneof_decl.add().name = oneof
        for number, fname, ftype, label, type_name, in_oneof in fields:
            fld = m.field.add()
            fld.name, fld.number, fld.type, fld.label = fname, number, ftype, label
            if type_name:
                fld.type_name = type_name
            if in_oneof:
                fld.oneof_index = 0
        return m

    rep, opt = FD.LABEL_REPEATED, FD.LABEL_OPTIONAL
    message("BytesList", [(1, "value", FD.TYPE_BYTES, rep, None, False)])
    message("FloatList", [(1, "value", FD.TYPE_FLOAT, rep, None, False)])
    message("Int64List", [(1, "value", FD.TYPE_INT64, rep, None, False)])
    message(
        "Feature",
        [
            (1, "bytes_list", FD.TYPE_MESSAGE, opt, f".{_PACKAGE}.BytesList", True),
            (2, "float_list", FD.TYPE_MESSAGE, opt, f".{_PACKAGE}.FloatList", True),
            (3, "int64_list", FD.TYPE_MESSAGE, opt, f".{_PACKAGE}.Int64List", True),
        ],
        oneof="kind",
    )
    features = message("Features", [(1, "feature", FD.TYPE_MESSAGE, rep, f".{_PACKAGE}.Features.FeatureEntry", False)])
    entry = message(
        "FeatureEntry",
        [
            (1, "key", FD.TYPE_STRING, opt, None, False),
            (2, "value", FD.TYPE_MESSAGE, opt, f".{_PACKAGE}.Feature", False),
        ],
        nested=features,
    )
    entry.options.map_entry = True
    message("Example", [(1, "features", FD.TYPE_MESSAGE, opt, f".{_PACKAGE}.Features", False)])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    return {
        name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{name}"))
        for name in ("Example", "Feature", "Features", "BytesList", "FloatList", "Int64List")
    }


_CLASSES = _build()
Example = _CLASSES["Example"]
Feature = _CLASSES["Feature"]
