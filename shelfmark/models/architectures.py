"""Input types, layers and learning rates of the four classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from shelfmark.categories import N_CATEGORIES
from shelfmark.models.inputs import DenseInputs, Inputs, PictureInputs, TermInputs
from shelfmark.models.network import Layers, init_layers


@dataclass(frozen=True)
class Architecture:
    """A network specification. ``units`` maps each layer's stored name to its size, in layer order.

    ``gains`` holds optional per-layer scale factors for the initial weights.
    """

    name: str
    inputs: type[Inputs]
    units: Mapping[str, int]
    learning_rate: float
    gains: Mapping[str, int] = field(default_factory=dict)

    def untrained(self, n_inputs: int, seed: int) -> Layers:
        """Initialize the layers for training."""
        layers = init_layers(n_inputs, self.units, seed)
        return {
            name: matrix * self.gains.get(name, 1) for name, matrix in layers.items()
        }

    @property
    def layer_names(self) -> list[str]:
        """The layer names, from input to output."""
        return list(self.units)

    @property
    def head(self) -> Architecture:
        """The classification head: the output layer alone, which takes the last hidden layer's activations."""
        return replace(
            self, inputs=DenseInputs, units=dict(list(self.units.items())[-1:])
        )


TEXT = Architecture(
    "text", TermInputs, {"text_hidden": 128, "text_output": N_CATEGORIES}, 0.01
)
IMAGE = Architecture("image", DenseInputs, {"image_output": N_CATEGORIES}, 0.01)
FUSION = Architecture(
    "fusion",
    DenseInputs,
    {"fusion_hidden1": 512, "fusion_hidden2": 128, "fusion_output": N_CATEGORIES},
    0.0015,
)
PIXEL = Architecture(
    "pixel",
    PictureInputs,
    {"pixel_patches": 32, "pixel_features": 1280, "pixel_output": N_CATEGORIES},
    0.01,
    {"pixel_patches": 1024, "pixel_features": 8},
)

# The only layer that grows with the data: it has one row per term.
TERM_LAYER = TEXT.layer_names[0]
# The layers that extract features from an image.
BACKBONE_LAYERS = PIXEL.layer_names[:-1]
