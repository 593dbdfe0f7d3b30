"""Reference implementation of the saved networks, without layer fusion or reordering."""

import json

import numpy as np

from tests.support import read_input


class PlainNet:
    def __init__(
        self, tensors: dict[str, np.ndarray], class_names: dict[str, str] = {}
    ):
        self.tensors, self.names = tensors, class_names

    @classmethod
    def saved(cls, data_dir: str, name: str) -> "PlainNet":
        (row,) = (
            row for row in read_input(data_dir, "saved_nets") if row["net"] == name
        )
        tensors = {t["name"]: np.reshape(t["data"], t["shape"]) for t in row["tensors"]}
        return cls(tensors, json.loads(row["class_mapping"] or "{}"))

    def _linear(self, x, name):
        return x @ self.tensors[f"{name}.weight"].T + self.tensors[f"{name}.bias"]

    def _convolve(self, x, name):
        height, width = x.shape[:2]
        padded = np.pad(x, ((1, 1), (1, 1), (0, 0)))
        weight = self.tensors[f"{name}.weight"]
        return self.tensors[f"{name}.bias"] + sum(
            padded[row : row + height, column : column + width]
            @ weight[..., row, column].T.copy()
            for row in range(3)
            for column in range(3)
        )

    def _activate(self, x, layer):
        bn_keys = ("weight", "bias", "running_mean", "running_var")
        weight, bias, mean, variance = (
            self.tensors[f"bn{layer}.{key}"] for key in bn_keys
        )
        x = (x - mean) / np.sqrt(variance + 0.00001) * weight + bias
        return x * (x.real > 0)

    def log_probabilities(self, x):
        """Return class log probabilities for an image, a feature vector or a batch of vectors."""
        x = np.asarray(x, np.float64)
        if "conv1.weight" in self.tensors:
            for layer in range(1, 7):
                x = self._activate(self._convolve(x, f"conv{layer}"), layer)
                if layer % 2 == 0:
                    x = x.reshape(len(x) // 2, 2, len(x) // 2, 2, -1).max((1, 3))
            logits = self._linear(x.mean((0, 1)), "fc")
        else:
            for layer in (1, 2):
                x = self._activate(self._linear(x, f"fc{layer}"), layer)
            logits = self._linear(x, "fc3")
        logits = logits - logits.real.max(-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(-1, keepdims=True))

    def prediction(self, x) -> tuple[int, str, float]:
        log_probs = self.log_probabilities(x)
        label = int(log_probs.argmax())
        return (
            label,
            self.names.get(str(label), str(label)),
            float(np.exp(log_probs[label])),
        )

    def losses(self, x, targets):
        return -self.log_probabilities(x)[np.arange(len(targets)), targets]

    def gradients(self, x, targets) -> dict[str, np.ndarray]:
        """Compute the mean loss gradient to machine precision by complex-step differentiation."""
        grads = {}
        for name, tensor in self.tensors.items():
            if "running" not in name:
                steps = 1e-30j * np.eye(tensor.size).reshape(-1, *tensor.shape)
                perturbed_nets = (
                    PlainNet({**self.tensors, name: tensor + step}) for step in steps
                )
                partials = [
                    net.losses(x, targets).mean().imag * 1e30 for net in perturbed_nets
                ]
                grads[name] = np.reshape(partials, tensor.shape)
        return grads
